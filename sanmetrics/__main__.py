"""Entry point for ``python -m sanmetrics`` and spark-submit."""

from sanmetrics.cli import main

main()
