from junctura.cli import main

main()
