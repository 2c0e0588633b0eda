from slatecraft.cli import main

main()
