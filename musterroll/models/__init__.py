"""Record linkage models for cases that exact key matching cannot resolve."""
