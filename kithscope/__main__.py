import sys

from kithscope.cli import main

sys.exit(main())
