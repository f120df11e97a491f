"""Entry point for ``python -m laurelbeat``."""

from laurelbeat.cli import main

if __name__ == "__main__":
    main()
