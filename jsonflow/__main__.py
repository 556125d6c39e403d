import sys

from jsonflow.cli import main

sys.exit(main())
