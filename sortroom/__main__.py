from sortroom.cli import main

main()
