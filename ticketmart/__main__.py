import sys

from ticketmart.cli import main

sys.exit(main())
