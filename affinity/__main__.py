from affinity.cli import main

main()
