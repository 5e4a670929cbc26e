import sys

from aerograph.cli import main

sys.exit(main())
