"""Entry point for ``python -m keepline`` and ``spark-submit``."""

from keepline.cli import main

if __name__ == "__main__":
    main()
