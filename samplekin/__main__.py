from samplekin.cli import main

main()
