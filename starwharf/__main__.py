from starwharf.cli import main

raise SystemExit(main())
