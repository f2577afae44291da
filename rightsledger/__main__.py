import sys

from rightsledger.cli import main

sys.exit(main())
