"""Entry point for ``python -m clinicmart`` and ``spark-submit``."""

from clinicmart.cli import main

if __name__ == "__main__":
    main()
