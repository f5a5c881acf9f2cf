from desklens.cli import main

main()
