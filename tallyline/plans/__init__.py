"""Reports and jobs: daily reports, the daily run, history, exceptions, agents and profiles."""
