from firnline.cli import main
from firnline.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
