SELECT response_id, endpoint, resource_id, status, outcome FROM replies
