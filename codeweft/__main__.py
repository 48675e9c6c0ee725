"""Entry point for ``python -m codeweft`` and ``spark-submit``."""

from codeweft.cli import main

main()
