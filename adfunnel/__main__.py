"""Entry point for ``python -m adfunnel`` and for ``spark-submit``."""

from adfunnel.cli import main

if __name__ == "__main__":
    main()
