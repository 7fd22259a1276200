from strataloom.cli import main

main()
