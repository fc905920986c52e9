"""The warehouse jobs: staging loads, detail layer, marts, reports and refreshes."""
