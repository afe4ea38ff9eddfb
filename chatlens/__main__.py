from chatlens.cli import main

main()
