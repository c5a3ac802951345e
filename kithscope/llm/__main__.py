import sys

from kithscope.cli import main
from kithscope.llm.jobs import COMMANDS

sys.exit(main(jobs=COMMANDS, program="kithscope.llm"))
