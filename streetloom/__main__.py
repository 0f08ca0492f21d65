from streetloom.cli import main

main()
