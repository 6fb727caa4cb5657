"""Models fitted on experiment users. Each user is scored out of fold."""
