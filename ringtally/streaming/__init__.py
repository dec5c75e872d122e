"""Tables updated incrementally by Structured Streaming as calls, corrections, assignments and pages arrive.

No watermarks are used, because rows can arrive days late and must still be counted. Results are
independent of arrival order, micro-batch boundaries and job restarts.
"""
