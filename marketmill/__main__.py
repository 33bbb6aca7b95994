import sys

from marketmill.cli import main

sys.exit(main())
