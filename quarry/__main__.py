"""``python -m quarry`` runs the job command line (see ``quarry.plans``)."""

import sys

from quarry.plans.__main__ import main

sys.exit(main())
