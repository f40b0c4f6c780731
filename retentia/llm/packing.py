"""Pack tokenized documents into fixed-length training sequences with minimal padding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    substring,
)

from retentia.errors import SettingsError
from retentia.llm.batches import (
    TOKEN_ID,
    to_binary_array,
    lengths_to_offsets,
    select_id_and_text,
    map_slices,
    offsets_to_run_ids,
)
from retentia.llm.packing_plan import layout_stripes, plan_runs
from retentia.llm.tokenizing import library_encoder
from retentia.operators.joins import broadcast_or_salted_join
from retentia.operators.ordering import with_rank
from retentia.runtime import collect_bounded, create_local_dataframe, store


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing. Sequences hold ``window`` tokens, and each document ends with ``end_id``.

    The solver combines up to ``depth`` pieces per sequence and rounds lengths up to a multiple of ``step``,
    which adds fewer than ``step`` padding tokens per piece and shrinks the problem by ``step`` squared.
    ``max_padding`` is the additional padding ratio allowed to avoid splitting pieces; infinity disables splitting.
    """

    window: int = 2048
    end_id: int = 1
    depth: int = 3
    step: int = 4
    max_padding: float = 0.002

    def __post_init__(self) -> None:
        if min(self.window, self.depth, self.step) < 1 or self.window % self.step:
            raise SettingsError(
                "window, depth and step must be positive, and step must divide window."
            )
        if not self.max_padding >= 0:
            raise SettingsError("max_padding must be 0 or more.")


@dataclass(frozen=True)
class Packing:
    """A packed corpus, stored as two DataFrames with the join key ``piece_id``.

    ``pieces`` has ``doc_id``, ``start`` (the piece's token offset within its document), ``length``,
    ``doc_tokens`` and ``token_ids``; ``places`` has ``sequence_id`` and ``offset``. They are separate
    so that planning never shuffles the token ids.
    """

    pieces: DataFrame
    places: DataFrame
    window: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per ``sequence_id`` with padded ``token_ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
        sorted_pieces = array_sort(
            collect_list(struct("offset", "doc_id", "length", "token_ids"))
        )
        grouped = (
            self.pieces.join(self.places, "piece_id")
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("content"))
        )
        token_ids = aggregate(
            "content.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
        )
        padded_ids = rpad(
            token_ids,
            self.window * TOKEN_ID.itemsize,
            lit(np.array(pad_id, TOKEN_ID).tobytes()),
        )
        return grouped.select(
            "sequence_id",
            padded_ids.alias("token_ids"),
            col("content.doc_id").alias("doc_ids"),
            col("content.length").alias("lengths"),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: bytes,
    settings: PackingSettings = PackingSettings(),
) -> Packing:
    """Tokenize each document, chunk it into full windows plus a remainder, and assign each piece to a sequence.

    Remainders that pack poorly, such as many pieces just over half a window long, are split once more.
    Null or empty text produces only the end token, and long text is never truncated. Duplicate rows and
    rows with a null ``doc_id`` are packed like any other; pieces of equal size are placed in ``doc_id``
    order. Other columns are ignored, and empty input produces no pieces.
    """
    pieces = store(
        _tokenize_and_chunk(documents, tokenizer, settings).withColumn(
            "piece_id", monotonically_increasing_id()
        )
    )
    positions = _assign_positions(pieces, settings)
    crossing_pieces = store(
        positions.filter("head < length").select("piece_id", "head")
    )
    if not crossing_pieces.isEmpty():
        pieces = _split_crossing_pieces(pieces, crossing_pieces)
    return Packing(
        pieces, _assign_sequence_offsets(positions, settings.window), settings.window
    )


def _assign_positions(pieces: DataFrame, settings: PackingSettings) -> DataFrame:
    """Compute each piece's global ``position`` and ``head``, its token count before the next sequence boundary.

    Only the size histogram is collected to the driver. The plan maps the n-th piece of each size to a
    position, so pieces are ranked within their size, however skewed the sizes are, and joined to the plan.
    """
    size = expr(f"(length + {settings.step - 1}) div {settings.step}")
    piece_sizes = pieces.select(
        "piece_id", "doc_id", "start", "length", size.alias("size")
    )
    ranked = with_rank(piece_sizes, ["size"], ["doc_id", "start", "piece_id"], "number")
    return (
        ranked.join(broadcast(_build_stripe_plan(piece_sizes, settings)), "size")
        .withColumn("in_stripe", expr("number - 1 - pieces_before"))
        .filter("in_stripe BETWEEN 0 AND pieces - 1")
        .withColumn(
            "position", expr("origin + in_stripe div together * stride") * settings.step
        )
        .withColumn(
            "head", least("length", settings.window - col("position") % settings.window)
        )
    )


def _build_stripe_plan(piece_sizes: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return the stripes as a DataFrame. Its row count is bounded by the window, regardless of corpus size."""
    capacity = settings.window // settings.step
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in collect_bounded(
        piece_sizes.groupBy("size").count(), len(histogram), "piece sizes"
    ):
        histogram[size] = count
    rows, assigned_counts = [], [0] * len(histogram)
    for stripe in layout_stripes(
        plan_runs(histogram, settings.depth), capacity, settings.max_padding
    ):
        rows.append((*stripe, assigned_counts[stripe.size]))
        assigned_counts[stripe.size] += stripe.pieces
    schema = "size long, pieces long, together long, origin long, stride long, pieces_before long"
    return create_local_dataframe(piece_sizes.sparkSession, rows, schema)


def _to_head_and_tail(pieces: DataFrame) -> DataFrame:
    """Split each piece into a head row and, if tokens remain, a tail row at offset ``skip`` with id ``~piece_id``."""
    stack_expr = "stack(2, piece_id, 0L, head, ~piece_id, head, length - head) AS (part_id, skip, part_length)"
    stacked = (
        pieces.selectExpr("*", stack_expr)
        .filter("part_length > 0")
        .drop("piece_id", "length")
    )
    return stacked.withColumnsRenamed({"part_id": "piece_id", "part_length": "length"})


def _assign_sequence_offsets(positions: DataFrame, sequence_length: int) -> DataFrame:
    parts = _to_head_and_tail(positions).withColumn(
        "sequence_id", expr(f"(position + skip) div {sequence_length}")
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(
        "position", desc("size"), "number"
    )
    return parts.select(
        "piece_id",
        "sequence_id",
        (F.sum("length").over(window_spec) - col("length")).alias("offset"),
    )


def _split_crossing_pieces(pieces: DataFrame, crossing_pieces: DataFrame) -> DataFrame:
    with_head = broadcast_or_salted_join(
        pieces, crossing_pieces, ["piece_id"]
    ).withColumn("head", coalesce("head", "length"))
    byte_offset, byte_length = (
        (col(name) * TOKEN_ID.itemsize).cast("int") for name in ("skip", "length")
    )
    updated_columns = {
        "start": expr("start + skip"),
        "token_ids": substring("token_ids", byte_offset + 1, byte_length),
    }
    return (
        _to_head_and_tail(with_head).withColumns(updated_columns).select(pieces.columns)
    )


def _tokenize_and_chunk(
    documents: DataFrame, tokenizer: bytes, settings: PackingSettings
) -> DataFrame:
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, doc_offsets = library_encoder(broadcast_tokenizer.value).encode(
            batch["text"], settings.end_id
        )
        doc_tokens = np.diff(doc_offsets)
        first_piece_idx = lengths_to_offsets(-(-doc_tokens // settings.window))
        doc_idx = offsets_to_run_ids(first_piece_idx)
        start = (np.arange(len(doc_idx)) - first_piece_idx[doc_idx]) * settings.window
        piece_offsets = np.append(doc_offsets[doc_idx] + start, len(token_ids))
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_idx],
            "token_ids": to_binary_array(token_ids, piece_offsets),
        }

    text_df = select_id_and_text(documents)
    return map_slices(
        text_df,
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )
