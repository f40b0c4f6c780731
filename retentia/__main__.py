"""Entry point for ``python -m retentia <job> ...``."""

import sys

from retentia.cli import main

sys.exit(main())
