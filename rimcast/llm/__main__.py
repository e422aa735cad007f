from rimcast.cli import main
from rimcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], prog="rimcast.llm")
