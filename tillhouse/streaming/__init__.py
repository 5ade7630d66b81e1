"""Structured Streaming versions of the warehouse jobs.

Orders may arrive years late and are deduplicated against stored keys indefinitely, so these jobs do not
use watermarks. The output tables themselves serve as the state.
"""
