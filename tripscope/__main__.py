"""Entry point for ``python -m tripscope``."""

from tripscope.cli import main

main()
