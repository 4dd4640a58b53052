from fleetwright.cli import main

main()
