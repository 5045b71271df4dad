import sys

from chopcast.cli import main

sys.exit(main())
