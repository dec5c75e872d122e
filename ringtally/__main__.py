from ringtally.cli import main

main()
