"""Structured Streaming jobs that incrementally update tables as feed records arrive.

Records can arrive months late and none may be lost, so no job drops rows behind a watermark.
Instead, each job corrects its stored results. A job resumes when restarted with the same output
folder.
"""
