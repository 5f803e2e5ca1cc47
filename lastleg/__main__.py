from lastleg.cli import main

main()
