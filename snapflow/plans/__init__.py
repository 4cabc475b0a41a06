"""Jobs and ready-to-run queries over a dataset folder."""
