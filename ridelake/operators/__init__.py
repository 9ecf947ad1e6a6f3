"""DataFrame -> DataFrame operators: cleaning, marts, reports and analytics."""
