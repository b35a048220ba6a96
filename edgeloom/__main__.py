from edgeloom.cli import main

main()
