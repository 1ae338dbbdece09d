"""Entry point for ``python -m matchlens`` and ``spark-submit``."""

from matchlens.cli import main

if __name__ == "__main__":
    main()
