"""The three end-to-end CSV export jobs and their resumable runner."""
