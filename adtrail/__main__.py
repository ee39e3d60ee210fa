"""Entry point for ``python -m adtrail``."""

from adtrail.cli import main

main()
