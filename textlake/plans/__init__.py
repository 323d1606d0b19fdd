"""Named queries over a data folder and the file-writing batch jobs."""
