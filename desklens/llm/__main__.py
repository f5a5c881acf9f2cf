from desklens.cli import main
from desklens.llm.jobs import JOBS

main(jobs=JOBS, program="desklens.llm")
