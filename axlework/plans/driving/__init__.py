"""Driving agents: closed routes and the trips recorded on them."""
