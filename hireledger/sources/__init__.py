"""Readers that parse exports, requests, the feed and the reject log into records."""
