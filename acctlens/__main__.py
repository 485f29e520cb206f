from acctlens.cli import main

main()
