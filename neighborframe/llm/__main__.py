import sys

from neighborframe.llm.cli import main

sys.exit(main())
