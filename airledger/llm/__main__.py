from airledger.cli import main
from airledger.llm.queries import JOBS

main(offered={job.__name__: job for job in JOBS})
