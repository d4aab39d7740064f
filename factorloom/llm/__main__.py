from factorloom.cli import main
from factorloom.llm import jobs

if __name__ == "__main__":
    main(offered={name: getattr(jobs, name) for name in jobs.__all__})
