"""CLI entry point for ``python -m neighborframe`` and spark-submit."""

from neighborframe.cli import main

raise SystemExit(main())
