"""Entry point for ``python -m kioskledger`` and spark-submit."""

from kioskledger.cli import main

if __name__ == "__main__":
    main()
