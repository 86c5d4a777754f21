from tillflow.cli import main

raise SystemExit(main())
