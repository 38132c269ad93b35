from roadtally.cli import main

main()
