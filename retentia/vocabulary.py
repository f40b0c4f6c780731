"""Domain constants: category labels, band boundaries and keyword lists.

Labels are Portuguese, like the source data. Stored models and category codes depend on their exact
spelling.
"""

from retentia.functions.bands import Bands

# Features used to train and score the segmentation model, in model order.
SEGMENT_FEATURES = (
    "value_band",
    "tenure_band",
    "region",
    "speed_band",
    "support_profile",
    "churn_status",
    "client_type",
    "due_day_band",
    "product_type",
    "product_channel",
)

# Numeric measures reported alongside those features.
SEGMENT_MEASURES = (
    "contract_value",
    "tenure_months",
    "speed_number",
    "total_tickets",
    "negative_tickets",
    "resolved_tickets",
)

# Source columns used directly as categorical features.
CONTRACT_CATEGORIES = (
    "contract_type",
    "client_type",
    "business_sector",
    "city",
    "product_type",
    "product_channel",
    "cancellation_reason",
    "churn_type",
)
TICKET_CATEGORIES = ("ticket_type", "support_origin")

# Category labels.
ACTIVE = "ativo"
REQUESTED = "solicitou_cancel"
CANCELLED = "cancelado"
NO_SUPPORT = "sem_atendimento"
SOME_SUPPORT = "com_atendimento"
TROUBLED = "problematico"
INTERIOR, CAPITAL = "interior", "curitiba"
NO, YES = "Não", "Sim"
BANK_SLIP = "Boleto"
DIRECT_DEBIT = "Débito Automático"
HIGH_RISK = "ALTO"
MEDIUM_RISK = "MÉDIO"
LOW_RISK = "BAIXO"

# Placeholders for missing, out-of-range or rare values.
UNKNOWN_FEATURE = "desconhecido"
UNKNOWN_CLIENT_TYPE = "indefinido"
UNKNOWN_LABEL = "UNKNOWN"
MISSING = "MISSING"
MISSING_BAND = "nan"
NOT_AVAILABLE = "N/A"
OTHER_CATEGORY = "outros"

# Spellings of the capital city.
CAPITAL_SPELLINGS = ("CURITIBA", "Curitiba", "curitiba")

# Keywords that flag a ticket as negative, and statuses that flag it as resolved. The contract view
# matches the full lists case-insensitively; training and scoring match the strict ones exactly.
NEGATIVE_KEYWORDS = (
    "reclamacao",
    "reclamação",
    "problema",
    "erro",
    "falha",
    "defeito",
    "ruim",
    "insatisfacao",
)
RESOLVED_STATUSES = ("FECHADO", "RESOLVIDO", "CONCLUIDO")
STRICT_NEGATIVE_KEYWORDS = ("reclamacao", "problema")
STRICT_RESOLVED_STATUS = "Fechado"

# Product name keywords that suggest an add-on service.
MESH_KEYWORDS = ("mesh", "wifi", "wi-fi", "wireless")
VIDEO_A_KEYWORDS = ("hbo", "premium", "max")
VIDEO_B_KEYWORDS = ("paramount", "plus", "streaming")

# Inclusive upper bounds for the monthly fee, tenure in months, speed in Mbps and due day.
VALUE_BANDS = Bands(
    {"muito_baixo": 105, "baixo": 120, "medio": 135, "alto": 155}, beyond="muito_alto"
)
TENURE_BANDS = Bands(
    {"muito_novo": 10, "novo": 21, "medio": 38, "antigo": 73}, beyond="muito_antigo"
)
SPEED_BANDS = Bands(
    {"baixa": 100, "media": 300, "alta": 500, "muito_alta": 700}, beyond="ultra"
)
DUE_DAY_BANDS = Bands({"inicio_mes": 10, "meio_mes": 20, "fim_mes": 31})
DEFAULT_DUE_DAY = 15

# Coarser commercial tiers for fee and tenure.
VALUE_TIERS = Bands(
    {"baixo_valor": 100, "medio_valor": 300, "alto_valor": 1000},
    "premium",
    from_zero=True,
)
TENURE_TIERS = Bands(
    {"novo": 6, "estabelecido": 24, "veterano": 60}, "longo_prazo", from_zero=True
)

ADDON_FLAGS = ("mesh_1", "mesh_2", "mesh_3", "club", "video_a", "video_b", "insurance")

# Categories in ascending business order, used for ordinal encoding.
CATEGORY_ORDERS = {
    "value_band": VALUE_BANDS.labels,
    "tenure_band": TENURE_BANDS.labels,
    "speed_band": SPEED_BANDS.labels,
    "due_day_band": DUE_DAY_BANDS.labels,
    "churn_status": (ACTIVE, REQUESTED, CANCELLED),
    "support_profile": (NO_SUPPORT, SOME_SUPPORT, TROUBLED),
    "region": (INTERIOR, CAPITAL),
    "billing_method": (BANK_SLIP, DIRECT_DEBIT),
    **dict.fromkeys(("loyal", *ADDON_FLAGS), (NO, YES)),
}
