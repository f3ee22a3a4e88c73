"""Entry point for ``python -m tabulith``."""

from tabulith.cli import main

if __name__ == "__main__":
    main()
