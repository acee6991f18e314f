from spendloom.cli import main

main()
