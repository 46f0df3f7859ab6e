from shelfpulse.cli import main

main()
