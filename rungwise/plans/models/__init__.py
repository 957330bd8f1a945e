"""Published dashboard models and their build, refresh and export jobs."""
