from shelfline.cli import main
from shelfline.llm import queries

main(functions={name: getattr(queries, name) for name in queries.__all__})
