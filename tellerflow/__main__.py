from tellerflow.cli import main

main()
