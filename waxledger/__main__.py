from waxledger.cli import main

raise SystemExit(main())
