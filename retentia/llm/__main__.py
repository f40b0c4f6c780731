"""Entry point for ``python -m retentia.llm <command> ...``."""

import sys

from retentia.llm.commands import main

sys.exit(main())
