"""Entry point for ``python -m commentmill.llm`` and ``spark-submit``."""

import sys

from commentmill.cli import main
from commentmill.llm.commands import COMMANDS

sys.exit(main(commands=COMMANDS, program="commentmill.llm"))
