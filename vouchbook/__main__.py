import sys

from vouchbook.cli import main

sys.exit(main())
